"""Entry point for ``python -m branchwise`` and ``spark-submit``."""

from branchwise.cli import main

if __name__ == "__main__":
    main()
