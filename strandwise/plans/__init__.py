"""Run configuration: parameter grids and the expansion of stored plans into trials."""
