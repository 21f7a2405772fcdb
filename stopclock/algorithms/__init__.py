"""Domain-independent algorithms that stay parallel under heavy key skew."""
