"""DataFrame-to-DataFrame operators over keyed records and the tables made from them."""
