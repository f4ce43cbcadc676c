"""Jobs that load and maintain the warehouse tables, with one module per subject area.

Each module has up to three layers: pure DataFrame transformations, steps that apply them within a
warehouse ``Transaction``, and entry points that take directory paths. A maintenance entry point
first runs the initial load of its target table if the table does not exist yet.
"""
