"""Column helpers shared by the operators: time spans, exact money steps, ranks."""
