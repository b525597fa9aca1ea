"""Activity reports, sketches and link analysis on the stored fact and dimension tables."""
