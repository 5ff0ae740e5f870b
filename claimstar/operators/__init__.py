"""Generic operators: keys, slowly changing dimensions, lookups, constraints, sampling."""
