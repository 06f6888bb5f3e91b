"""The gold layer: business tables defined as query plans over live rows, and the refreshes that materialize them."""
