"""Small test corpora. All texts and benchmark questions in this directory are synthetic."""

import random
from functools import cache

from tokenizers import Tokenizer

from branchwise.llm.vocabulary import get_default_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id doc version key row rows cell size count ids label leaf place digest copies".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "it's we'll 'tis ''s don't I'M 3.14 1,000 a1b2",
    "tabs\t\tand  spaces   \n\nand\r\nlines \x0b\x0c ",
    "no-break   space  　 wide\u0085   end ",
    "naïve Straße İstanbul 日本語のテキスト 🙂🙃 é \x00 \x1c ",
    "before <|endoftext|> after<|endoftext|><|endoftext|> <|endoftext",
    "a" * 3000,
]


def random_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeinorstlu")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case and long texts, a null id, a duplicate id and duplicate rows."""
    long_text = random_text(0, 30_000)
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text]))
    return [
        *rows,
        (None, "no id"),
        (3, "same id"),
        rows[4],
        rows[-1],
        (-(1 << 40), "far below"),
    ]


def documents(spark, rows, partitions: int = 3):
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        partitions
    )
    return docs.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(get_default_tokenizer_path())


def library_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids
