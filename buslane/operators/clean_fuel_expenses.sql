-- The clean fuel_expenses table: what clean_fuel_expenses returns.
SELECT * FROM clean_fuel_expenses
