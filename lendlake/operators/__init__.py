"""General-purpose DataFrame operators that stay exact and parallel under heavy key skew."""
