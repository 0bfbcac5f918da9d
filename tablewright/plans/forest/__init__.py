"""Forest plots: data profiling, imputation and cover type classification."""
