"""Column expressions: general arithmetic in ``values``, business rules in ``rules``."""
