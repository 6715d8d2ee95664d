"""Analytics on loyalty member value, behaviour and relationships."""
