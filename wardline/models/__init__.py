"""Models fitted on the derived tables: risk, early warning, forecasting, clustering and effect estimation."""
