"""Reports and jobs over the warehouse star."""
