"""Jobs over the input tables: one module per workload, each job a function of (spark, data_dir)."""
