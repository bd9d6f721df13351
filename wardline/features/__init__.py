"""Features built by resampling, aligning and aggregating the derived time series per stay."""
