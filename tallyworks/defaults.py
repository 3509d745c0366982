"""Default job parameters. Jobs never read the system clock; pass ``as_of`` to report on a different date."""

from datetime import date

AS_OF = date(2025, 6, 30)
HISTORY_START = date(2024, 1, 1)
TRAINING_CUTOFF = date(2025, 4, 1)

TEAM_KEY = "CORE"
CHAT_SOURCE = "slack"
BUSINESS_TIME_ZONE = "America/New_York"

# Page set and properties used by the write-back jobs.
BOOK_PAGES = "books"
NAME_PROPERTY = "Name"
BOOK_TITLE_PROPERTY = "bookTitle"
COVER_PROPERTY = "remoteImageUrl"
