"""DataFrame transformations that turn raw invoice lines into scored, labelled customers."""
