"""Jobs that turn raw text tables into training data: cleaning, deduplication, mixing and packing."""
