"""Table schemas, readers, cart-document parsing and table writers."""
