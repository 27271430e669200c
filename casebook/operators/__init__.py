"""DataFrame-to-DataFrame operators: cleaning, coding, geography, population, reports, sheets, checks."""
