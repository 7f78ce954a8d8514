"""Tables that are updated incrementally as a feed's files arrive."""
