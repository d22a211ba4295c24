"""DataFrame transformations used by the jobs. They take no paths and publish no output."""
