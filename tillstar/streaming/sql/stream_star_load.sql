-- The live rows of the streamed star are those of a star rebuilt from the whole feed.
${plans.star_full_refresh}
