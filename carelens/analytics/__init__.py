"""Programme indicators on immunisation, growth, stock and facility performance."""
