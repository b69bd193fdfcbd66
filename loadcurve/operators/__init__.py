"""DataFrame-to-DataFrame transforms. All are lazily evaluated and perform no writes."""
