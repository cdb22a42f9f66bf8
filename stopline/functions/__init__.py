"""Column expressions and scalar helpers; nothing here reads, shuffles or writes data."""
