"""Row-level extracts for analysts and other systems: wide, filtered, enriched or exported."""
