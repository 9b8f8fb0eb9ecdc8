"""DataFrame operators shared by the reports: expansion, zero filling, comparison and ranking."""
