"""Column expressions for game rules, rounding, UTC time and strict JSON; matrix helpers."""
