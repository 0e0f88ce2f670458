SELECT * EXCLUDE (is_sparse_typed), n_different_typed = 0 AS identical FROM twin_counts
