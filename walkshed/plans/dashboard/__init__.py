"""Dashboard datasets: filters, summaries, map layers and the CSV export."""
