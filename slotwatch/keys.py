"""Key column lists and shared constants."""

# A series is one center offering one test type.
SERIES = ["id", "test"]
# A slot is one appointment time of one series.
SLOT = ["id", "test", "appointment"]

# Local zone of the portal's wall times.
DEFAULT_TZ = "Europe/London"

# Status and action labels.
AVAILABLE = "available"
BOOKED = "booked"
BOOK = "book"
CANCEL = "cancel"
