"""Query plans: silver cleaning, gold stars, reports, data-quality jobs and the layer loads."""
