"""Work tables of the training-text operators: written to the shared folder and read back."""

from starsmith.operators.ordered import (PART, PLACE, new_folder, stored, stored_in_order, with_rank,
                                         with_running_totals)

__all__ = ["PART", "PLACE", "new_folder", "stored", "stored_in_order", "with_rank", "with_running_totals"]
