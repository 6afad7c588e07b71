"""Writers for exports, published datasets and persisted tables."""
