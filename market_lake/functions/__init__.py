"""Column expressions shared by the operators: time parsing and formatting,
JSON path access over raw text, and label clean-up."""
