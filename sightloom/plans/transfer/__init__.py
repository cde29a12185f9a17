"""Transfer learning with a frozen image network and a retrained softmax head."""
