"""Plans built from the operators: collection, reports and job entry points."""
