"""Pipeline jobs. Each reads its input from paths, applies the operators and writes its output."""
