"""Models trained on the tables: who pays, what a flat costs, how long it takes to sell, what is bought next."""
