"""Read-only reports on companies, trading and unemployment.

By convention, a ``fact`` parameter is the stock fact table or a DataFrame with a compatible schema,
and ``symbol_months`` is the output of ``monthly.aggregate_symbol_months`` for it. Entry points
derive both from staging by default, or read the warehouse tables when ``warehouse_dir`` is set.
"""
