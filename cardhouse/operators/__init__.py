"""Generic DataFrame operators with no card or fraud domain logic."""
