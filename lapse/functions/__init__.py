"""Column expressions shared by the feature, preparation and model code (all JVM-side)."""
