"""Dashboard metrics, operational statistics and models built on the mart and the star schema."""
