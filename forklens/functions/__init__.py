"""Column functions shared by the operators (text and time formatting)."""
