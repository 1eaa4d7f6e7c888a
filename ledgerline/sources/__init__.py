"""Reading source tables, storing models, and the invoice CSV export format."""

from ledgerline.sources.tables import (
    freeze,
    is_complete,
    materialize,
    read_model,
    read_source,
)

__all__ = ["freeze", "is_complete", "materialize", "read_model", "read_source"]
