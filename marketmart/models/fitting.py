"""Shared model utilities: the training cutoff, the collinearity threshold and persistence."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from marketmart.operators.shaping import create_literal_df
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

# Models are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF_DATE = dt.date(2023, 1, 1)

# Predictors are collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_LIMIT = 1e-10


def save_model_table(
    warehouse: Warehouse, table: Table, *rows: Mapping[str, object]
) -> None:
    """Overwrite a model's table with the rows from its latest fit."""
    warehouse.store(
        table, lambda: create_literal_df(warehouse.spark, table.columns, rows)
    )
