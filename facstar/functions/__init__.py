"""`Column -> Column` rules: cleaning, list parsing, text and time helpers, name normalisation."""
