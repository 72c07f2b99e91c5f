"""Row count reconciliation to verify that a job accounts for every input row."""

import logging

logger = logging.getLogger(__name__)


class RowCountMismatch(RuntimeError):
    """Raised when a job's per-category row counts do not sum to its input row count."""


def check_row_counts(n_input: int, **category_counts: int) -> None:
    """Log the row count per category, or raise if the counts do not sum to `n_input`."""
    if sum(category_counts.values()) != n_input:
        raise RowCountMismatch(
            f"{n_input} rows were read, but the parts are {category_counts}"
        )
    logger.info("%d rows read: %s", n_input, category_counts)
