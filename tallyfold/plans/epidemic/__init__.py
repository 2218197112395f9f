"""Daily epidemic reports by location: loading, rates, peaks, totals and vaccination coverage."""
