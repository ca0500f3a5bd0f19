"""Business constants for the deal exposure report."""

from datetime import date

from dealprism.functions.dates import day_range

# The reporting period. August is excluded because the order feed began in mid-August 2014.
FIRST_REPORT_DAY = date(2014, 9, 1)
LAST_REPORT_DAY = date(2015, 7, 31)
REPORT_DAYS = day_range(FIRST_REPORT_DAY, LAST_REPORT_DAY)
REPORT_MONTHS = (1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12)

# The valid date range for the feeds; dates outside it come from misconfigured clocks.
CALENDAR_DAYS = day_range(date(2014, 1, 1), date(2015, 12, 31))

# The first day whose pages come from the recent extract instead of the archive.
FIRST_RECENT_EXTRACT_DAY = date(2015, 1, 1)

# Codes used by the website's feeds.
DEAL_CONTENT_TYPE = "deal"
SEARCH_HEADER = "query-search"
HUMAN_FLAG = 0
BOT_FLAG = 1

# The report's label for a null campaign.
NO_CAMPAIGN = "NO CAMPAIGN"
