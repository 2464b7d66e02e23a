"""Column expressions for dates, money, text, labels and JSON. None of them shuffles or runs a job."""
