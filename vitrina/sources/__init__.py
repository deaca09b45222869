"""Reading the shop tables with fixed schemas, and writing reports out."""
