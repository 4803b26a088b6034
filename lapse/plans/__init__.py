"""Query plans: the snapshot clock and cohort, feature families, the wide feature table and trends."""
