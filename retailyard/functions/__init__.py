"""Column expressions for the shop's text, money, date and label rules."""
