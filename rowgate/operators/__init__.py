"""DataFrame operators available to rules, and the distributed algorithms that implement them."""
