"""Default reporting dates for the built-in queries.

They assume a dump that covers 2008 to 2011. All times are UTC.
"""

from datetime import datetime, time

AS_OF = datetime(2012, 1, 1)
HISTORY_AS_OF = datetime(2011, 1, 1)
FIRST_YEAR = 2008
BACKFILL_YEAR = 2009
# The daily job runs at this time on each batch date.
RUN_TIME = time(2, 0)
# Users who signed up later have not completed the onboarding trial's 30-day retention window.
TRIAL_SIGNUPS_BEFORE = datetime(2011, 12, 1)

# Time-based splits: models are trained on data before the first cutoff of their split and evaluated on the rest.
USERS_TEST_FROM = datetime(2011, 1, 1)
USERS_RECENT_FROM = datetime(2011, 10, 1)
POSTS_TEST_FROM = datetime(2011, 7, 1)
