"""The three fraud detection rules, the fraud report and related analyses."""
