"""Jobs and queries over the student tables, built from the operators."""
