"""The sales organisation's business constants, used as defaults by jobs and operators."""

from decimal import Decimal

# Ids up to and including this value are company-owned house accounts.
HOUSE_MAX_ID = 500
# The two top-level accounts of the official register.
COMPANY_IDS = (1, 21)
# Sentinel value that some rows use instead of a null sponsor.
NO_SPONSOR_ID = 0
# Status codes of accounts in good standing.
QUALIFYING_STATUSES = ("Z2", "Z3")
# Minimum unit volume for an account to qualify as a leader.
LEADER_QV = Decimal(1000)

# Inclusive campaign range and number of levels for the standard downline report.
REPORT_RANGE = (201819, 201907)
REPORT_LEVELS = 4
# Default campaign for single-campaign jobs.
CLOSING_CAMPAIGN = 201907

CAMPAIGNS_PER_YEAR = 26
CAMPAIGN_DAYS = 14
