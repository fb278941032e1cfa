"""DataFrame-to-DataFrame building blocks of the facts, the customer history and the reports."""
