"""Employee salary reports by department."""
