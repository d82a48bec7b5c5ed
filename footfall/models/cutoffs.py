"""Training cutoffs for the standard tables. Later data is held out for model evaluation."""

from datetime import UTC, datetime

SHOP_CUTOFF = datetime(2024, 3, 15, tzinfo=UTC)
APP_CUTOFF = datetime(2024, 3, 17, tzinfo=UTC)
