"""Lists, screens and comparisons of companies, sectors and the portfolio."""
