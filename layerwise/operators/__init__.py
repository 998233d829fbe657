"""Schema-generic DataFrame operators: ordering, cleaning, quality rules, profiling, star
modelling, analytics, approximations and models."""
