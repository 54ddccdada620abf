"""End-to-end workflows built from the operators: validation, routing, rule learning and maintenance."""
